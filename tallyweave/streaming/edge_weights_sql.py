"""Reference SQL for the edge weight stream's final output, which matches the batch job's."""

from tallyweave.plans.music.tracks_sql import COLLABORATION_EDGES

STREAM_EDGE_WEIGHTS = COLLABORATION_EDGES
