"""Farm parcel statistics by crop and by chapter, the crop dictionary's term for a crop family."""
