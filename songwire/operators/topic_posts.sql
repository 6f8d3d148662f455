-- The topic's rows with their link and the fields of their post.
WITH messages AS {{topic_messages}}
FROM {{linked_posts}}
