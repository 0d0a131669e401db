"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, so late rows are never dropped and the final tables do not depend on arrival
order or micro-batch boundaries. Each job returns its running query, which stops after processing all
available input, or keeps running if given a trigger ``interval`` such as '1 minute'.
"""
