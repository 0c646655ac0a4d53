"""Readers and writers: chain tables, the platform directory, JSON pages and CSV."""

from marketlens.sources.chain import ChainTables
from marketlens.sources.platforms import PlatformDirectory

__all__ = ["ChainTables", "PlatformDirectory"]
