"""Sources: Parquet tables, text, collections, topics, sockets and an ordered custom source."""
