"""Streaming forms of the batch operators: scoring new points and running validation scores.

The batch jobs read finite tables; these helpers apply the same column
logic to Structured Streaming inputs so that newly exported points can be
scored as they arrive and prediction logs can be scored while they grow.
"""

from ashgrid.streaming.scoring import running_confusion, score_point_stream

__all__ = ["running_confusion", "score_point_stream"]
