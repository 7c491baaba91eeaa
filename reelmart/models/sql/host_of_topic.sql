-- Expression: the host of the link in topic.
regexp_extract(topic, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#@]*@)?([^/?#:]*)', 3)
