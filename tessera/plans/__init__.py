"""Models of the medallion pipeline and the analyses built on them."""
