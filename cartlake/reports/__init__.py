"""Read-only reports on the topic, the lake, the warehouse and its aggregate states."""
