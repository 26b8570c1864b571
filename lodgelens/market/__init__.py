"""Market analytics on the star schema. `listings` always refers to the listing dimension."""
