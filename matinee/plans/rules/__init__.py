"""The assistant's rules as DataFrame transformations: question screening, ranking and answer moderation."""
