"""Generic DataFrame transformations, independent of the retail tables."""
