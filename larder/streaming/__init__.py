"""Streaming jobs, with the same calling convention as the batch jobs in ``larder.plans``.

Each job monitors a table's directory in ``data_dir`` for new files. Arbitrarily late data is
accepted, so a watermark could never evict state. Streaming state is therefore kept in the store's
tables, and each micro-batch touches only the keys it contains.
"""
