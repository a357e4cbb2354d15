"""Readers and writers: declared table schemas, text files and JSON Lines."""

from brindle.sources.tables import SCHEMAS, read_table
from brindle.sources.files import read_json_lines, read_text_lines, read_tsv, write_json_lines, write_tsv

__all__ = ["SCHEMAS", "read_table", "read_json_lines", "read_text_lines", "read_tsv",
           "write_json_lines", "write_tsv"]
