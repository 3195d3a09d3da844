"""File streams: statement JSON, ledger Parquet and text feeds, ingested with checkpoints."""

__all__ = [
]
