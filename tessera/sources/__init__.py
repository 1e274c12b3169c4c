"""Readers: Parquet tables, raw delimited text files, shop CSV exports, image folders."""

from tessera.sources.tables import read_table, TABLE_SCHEMAS
from tessera.sources.text import read_text_lines
from tessera.sources.shop_csv import read_shop_export
from tessera.sources.images import read_image_folder

__all__ = ["read_table", "TABLE_SCHEMAS", "read_text_lines", "read_shop_export", "read_image_folder"]
