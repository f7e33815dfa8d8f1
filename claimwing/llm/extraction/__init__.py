"""Main text extraction for web pages: `markup` converts HTML to text lines, and `line_blocks` selects the article."""
