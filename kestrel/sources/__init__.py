"""Reading and writing: CSV landing, raw landed-text parsing, catalog
tables, inline dimensions and small folder listings."""
