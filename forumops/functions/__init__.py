"""Column expressions shared by the jobs: user keys, words, links, tags, strict times, XML
escaping and US state labels."""
