"""Jobs that build, publish and maintain the warehouse's tables."""
