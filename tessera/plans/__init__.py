"""Workload jobs: bank features, accident reports, post sentiment, news text models, store ledger.

Each module holds operators over DataFrames and ``*_job`` functions that read a data folder.
"""
