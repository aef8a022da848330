"""DataFrame transformations that turn invoice lines into campaign actions."""
