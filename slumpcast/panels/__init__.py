"""Built-in panels for baseball plays and shipped order lines."""
