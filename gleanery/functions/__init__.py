"""Column expressions for text cleaning, chunking, JSON, text extraction and encryption."""
