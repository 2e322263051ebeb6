"""Maintain the area-code-to-state lookup and propagate its changes downstream."""
