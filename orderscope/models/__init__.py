"""Models for negative review drivers, delivery time prediction and buyer segmentation."""
