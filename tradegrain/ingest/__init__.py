"""Ingestion of raw node logs and block headers into swap and block metadata tables."""
