"""Generic DataFrame operators with no marketplace-specific logic.

They tolerate skewed keys because none requires an entire group to fit in a single task.
"""
