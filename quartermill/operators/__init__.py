"""Generic DataFrame operators, independent of series and population logic."""
