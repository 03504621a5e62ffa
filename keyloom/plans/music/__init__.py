"""The music catalogue: performers, their styles and their albums."""
