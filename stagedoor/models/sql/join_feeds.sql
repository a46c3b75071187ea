SELECT attendance.*, users.uid AS uid_1, users.username AS username_1, users.date_joined
FROM attendance JOIN users ON attendance.uid = users.uid
