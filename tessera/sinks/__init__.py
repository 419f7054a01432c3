"""Writers that publish DataFrames as tables or single named files."""
