"""The warehouse's medallion layers: Bronze (raw), Silver (cleaned) and Gold (star schema)."""
