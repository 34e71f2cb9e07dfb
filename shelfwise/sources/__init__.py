"""Reading the delivered tables and writing the warehouse layers."""
