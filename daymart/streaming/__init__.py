"""Structured Streaming forms of the daily counts, kept current as trip files arrive."""
