"""Writers: date-replacing tables, bronze snapshot landing and CSV export."""
