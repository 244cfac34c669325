"""Extract the main text of web pages by classifying a flat sequence of text blocks."""
