"""Models trained on tickets: routing, urgency, volume, client segments and themes."""
