"""Series ratings: listings, averages, rankings, similar series and recommendations."""
