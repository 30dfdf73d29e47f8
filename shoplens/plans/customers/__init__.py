"""Customer data quality: profiling the raw customer files, cleaning them, RFM
segmentation of buyers and targeting of prospects."""
