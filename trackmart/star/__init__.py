"""Transform staged events and catalog records into the fact and dimension tables of the star schema."""
