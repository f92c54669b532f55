"""Domain operators: plain DataFrame-to-DataFrame functions, one module per subject."""
