"""Column expressions: normalisation, money, deterministic draws and fake values."""
