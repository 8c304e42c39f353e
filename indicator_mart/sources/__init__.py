"""Readers and writers for the portal, raw files, workbooks, CSV snapshots and databases."""

from pyspark import cloudpickle

from indicator_mart.sources import csv_file, ods, transfer

# These are the only modules called from tasks. Pickle them by value so executors don't need the package installed.
for _module in (csv_file, ods, transfer):
    cloudpickle.register_pickle_by_value(_module)
