"""Tables maintained incrementally with Structured Streaming.

No watermarks are used, so late data is never dropped. Results match those of a batch job over the
same rows, regardless of arrival order or micro-batch boundaries.
"""
