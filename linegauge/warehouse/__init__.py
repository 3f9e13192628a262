"""The data model: cleaned log, star schema and marts, as DataFrame transformations."""
