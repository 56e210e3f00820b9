"""Building blocks that keep a job parallel when one key holds a large share of the rows."""
