"""Reports on surprises, clubs, prices and bookmakers that go beyond the fact tables."""
