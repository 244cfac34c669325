"""Transaction reports.

The input has ``trans_id``, ``cust_id``, ``trans_total``, ``trans_num_items`` and ``trans_desc``;
time-based reports also require ``trans_at``. Reports do not deduplicate rows or IDs.
"""
