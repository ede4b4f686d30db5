"""DataFrame transforms over readings, cars and alerts."""
