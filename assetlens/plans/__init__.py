"""Jobs that read a data set, run the operators and store dated results."""
