"""Fleet reporting: cleaned sources and the marts built on them.

``cleaning`` turns the raw register and movements into cleaned DataFrames;
``marts`` holds the per-plate and per-period marts; ``reports`` the
dashboard summary tables and scenario grids; ``export`` publishes them.
"""
