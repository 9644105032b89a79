"""Structured Streaming jobs over the flight message stream.

The stream is decoded with the same JSON rules as the batch decoder, counted with
streaming aggregations (state kept in the checkpoint), and ranked per micro-batch
inside ``foreachBatch`` with the same operators as the batch rankings.
"""
