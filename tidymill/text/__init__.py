"""Text processing: tokenization, word counts, word pairs, keywords and vocabulary estimates."""
