"""Reading data sets and writing dated snapshot tables."""
