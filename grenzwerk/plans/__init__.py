"""Jobs of the boundary layer build, each a function of DataFrames."""
