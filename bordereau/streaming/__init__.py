"""Live tables and alerts maintained by Structured Streaming.

Corrections can arrive weeks late and must still be applied, so the live tables are aggregations without a watermark:
hot keys are partially aggregated before the shuffle, arrival order is irrelevant, and state grows with the number of
keys. On a cluster, use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``). The alerts do use a
watermark, and reconcile late rows against stored ones.
"""
