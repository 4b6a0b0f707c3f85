"""Film document and vector generation, and retrieval of films relevant to a question or similar to another film."""
