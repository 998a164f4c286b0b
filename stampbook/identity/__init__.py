"""Identity resolution: group consumer ids into linked accounts, households and persons."""
