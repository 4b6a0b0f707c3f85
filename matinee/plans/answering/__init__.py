"""Jobs that call a chat model: answer generation, replays, recommendation explanations and grading."""
