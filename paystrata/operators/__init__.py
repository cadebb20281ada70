"""Generic DataFrame transformations with no customer or payment domain logic."""
