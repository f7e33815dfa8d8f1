"""Pack documents into training sequences: `pieces` tokenizes and chunks them, and `best_fit` bin-packs the chunks."""
