"""Readers and writers: Parquet tables, CSV folders, broker uploads, saved models."""

from tabrisk.sources.csv_io import csv_read, csv_write
from tabrisk.sources.models import model_load, model_save
from tabrisk.sources.records import records_source
from tabrisk.sources.synth import generate_applicants
from tabrisk.sources.tables import read_table

__all__ = ["csv_read", "csv_write", "generate_applicants", "model_load", "model_save", "read_table",
           "records_source"]
