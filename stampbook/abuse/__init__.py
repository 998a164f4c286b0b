"""Detection of members who fraudulently claim loyalty points."""
