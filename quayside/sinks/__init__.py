"""Writers: hour-partitioned and per-delivery outputs, catalog tables, JDBC."""
