"""Jobs over the feed tables, repository events and Q&A questions."""
