"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``
(``invoice_lines``, ``invoice_typed``, ``ltv_requests``, ``playbook_actions``).
"""
