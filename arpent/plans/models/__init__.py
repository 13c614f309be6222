"""Models for clustering communes by farming type, classifying unknown crops, and scoring land-cover change risk."""
