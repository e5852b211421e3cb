"""A Spark sales warehouse that loads CSV drops into a star schema and reporting marts."""
