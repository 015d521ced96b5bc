"""DataFrame operators designed to handle data skew, where one group holds most of the rows."""
