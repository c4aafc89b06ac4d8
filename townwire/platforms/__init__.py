"""Transform each platform's items into posts and comments in the common archive schema."""
